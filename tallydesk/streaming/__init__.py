"""Tables maintained incrementally from the source change streams.

Each ``start_*`` function returns running queries. By default they process the available data and stop;
with ``every="15 minutes"`` they keep running at that trigger interval. Checkpoints are stored in the target
directory, so a job restarted with the same target resumes where it stopped.
"""
