"""Tokenizer files, read on the driver and loaded once per Python worker."""

import os
from dataclasses import dataclass, field
from pathlib import Path

import sentencepiece
import tokenizers

from tallydesk.llm.pieces import PiecewiseEncoder
from tallydesk.llm.worker_memory import kept_for_operator


@dataclass(frozen=True)
class Vocabulary:
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    The content is serialized with the tasks, so executors do not need a local copy of the file.
    """

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        if not name.endswith((".json", ".model")):
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        return cls(name, Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())


@kept_for_operator
def library_encoder(vocabulary: Vocabulary) -> PiecewiseEncoder:
    """Build a single-threaded encoder on the tokenizer's library, with no added special tokens, truncation or padding."""
    if vocabulary.name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
        tokens = map(processor.id_to_piece, range(processor.vocab_size()))
        return PiecewiseEncoder(
            lambda texts: processor.encode(texts, num_threads=1), tokens
        )
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PiecewiseEncoder(
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        tokenizer.get_vocab(),
    )
