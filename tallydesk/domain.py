"""Categorical values and business thresholds shared by all jobs."""

# Documented values of the categorical source columns. Unrecognized source values are preserved.
TIERS = ("enterprise", "pro", "starter", "free")
CUSTOMER_STATUSES = ("active", "idle", "churned")
THREAD_STATUSES = ("todo", "snoozed", "done")
PRIORITIES = ("urgent", "high", "normal", "low")
CHANNELS = ("email", "slack", "chat", "api", "microsoft_teams")
LABELS = ("bug", "feature_request", "billing", "onboarding", "security", "general")

# Categories derived in the warehouse.
HEALTH_STATUSES = ("healthy", "idle", "needs_attention", "at_risk", "churned", "new")
RISK_FLAGS = ("critical", "warning", "ok")
WORKLOAD_STATUSES = ("overloaded", "busy", "normal", "light")

# Subsets of the values above used in business rules.
BILLED_TIERS = ("enterprise", "pro", "starter")
PAYING_TIERS = ("enterprise", "pro")
HIGH_PRIORITIES = ("urgent", "high")
DISTRESSED_STATUSES = ("needs_attention", "at_risk")

# First-response SLA target per tier, in minutes. Other tiers have no target.
FIRST_RESPONSE_TARGET_MINS = {"enterprise": 60, "pro": 240, "starter": 1440}

# Inclusive upper bound of each resolution time bucket, in minutes.
RESOLUTION_BUCKET_MINS = {
    "within_1h": 60,
    "within_8h": 480,
    "within_24h": 1440,
    "within_7d": 10080,
}

# A workload status applies when an agent's open thread count exceeds its threshold.
WORKLOAD_OPEN_THREADS = {"overloaded": 20, "busy": 12, "normal": 5}

# (tier, flag, threshold): an account is flagged when its monthly breach count exceeds the threshold.
RISK_FLAG_BREACHES = (
    ("enterprise", "critical", 1),
    ("enterprise", "warning", 0),
    ("pro", "warning", 3),
)

# A customer is no longer healthy once any of these thresholds is exceeded.
AT_RISK_ESCALATIONS = 2
NEEDS_ATTENTION_OPEN_THREADS = 5
IDLE_DAYS = 60

# An account is at risk when more than this percentage of its customers is distressed.
ACCOUNT_AT_RISK_PCT = 30

# First and last day of the calendar spine.
CALENDAR_SPAN = ("2020-01-01", "2030-12-31")

# Matches rows included in revenue and SLA metrics: any non-null tier except free.
IS_BILLED = "company_tier <> 'free'"

# Matches messages sent by an agent to the customer, excluding automated messages.
IS_AGENT_REPLY = "(event_type = 'message_sent' AND actor_type <=> 'user')"
