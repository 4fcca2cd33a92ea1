"""Customer record schema: the twenty input fields, their roles, and the columns of the two extracts."""

from collections.abc import Iterable

# The columns that every customer export must have, in declared order.
FIELDS = (
    "customer_id",
    "churn_flag",
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "contract_type",
    "payment_method",
    "internet_service",
    "phone_service",
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tech_support",
    "online_security",
    "streaming_tv",
    "streaming_movies",
    "paperless_billing",
    "num_products",
    "last_activity_days",
)

# The labels that the source systems are expected to send.
DECLARED_LABELS = {
    "contract_type": ("Month-to-Month", "One Year", "Two Year"),
    "payment_method": (
        "Bank Transfer",
        "Credit Card",
        "Electronic Check",
        "Mailed Check",
    ),
    "internet_service": ("DSL", "Fiber Optic", "No Internet"),
}
CONTRACTS = DECLARED_LABELS["contract_type"]
MONTH_TO_MONTH, ONE_YEAR, TWO_YEAR = CONTRACTS
UNKNOWN_LABEL = "Unknown"

FLAG_FIELDS = ("churn_flag", "senior_citizen")
NUMERIC_FIELDS = (
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "num_products",
    "last_activity_days",
)
CATEGORICAL_FIELDS = tuple(
    field
    for field in FIELDS
    if field not in ("customer_id", *FLAG_FIELDS, *NUMERIC_FIELDS)
)

# Fields grouped by imputation and outlier handling strategy.
MEDIAN_IMPUTED_FIELDS = ("tenure_months", "monthly_charges", "last_activity_days")
MODE_IMPUTED_FIELDS = tuple(DECLARED_LABELS)
UNKNOWN_IMPUTED_FIELDS = tuple(
    field for field in CATEGORICAL_FIELDS if field not in MODE_IMPUTED_FIELDS
)
WINSORIZED_FIELDS = ("tenure_months", "monthly_charges")

# The Yes/No fields that count towards the engagement score.
SERVICE_FIELDS = (
    "streaming_tv",
    "streaming_movies",
    "online_security",
    "tech_support",
    "phone_service",
)

# The sort keys that determine record recency for each input type.
EXPORT_ORDER = ("batch_id", "record_id")
DELIVERY_ORDER = ("file_id", "line_no")
CHANGE_ORDER = ("changed_at", "change_id")

# The keys of the segment extract and the columns of the high-risk detail extract, in published order.
SEGMENT_KEYS = (
    "tenure_group",
    "monthly_charges_group",
    "contract_type",
    "internet_service",
    "senior_citizen",
    "payment_method",
)
DETAIL_COLUMNS = (
    "customer_id",
    "churn_flag",
    "tenure_months",
    "tenure_group",
    "monthly_charges",
    "monthly_charges_group",
    "contract_type",
    "internet_service",
    "payment_method",
    "senior_citizen",
    "churn_risk_score",
    "monthly_revenue_at_risk",
    "projected_clv",
    "engagement_score",
    "last_activity_days",
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing any of the twenty required columns."""

    def __init__(self, missing_columns: list[str]) -> None:
        super().__init__(
            f"The input lacks required columns: {', '.join(missing_columns)}"
        )
        self.absent = missing_columns


def require_fields(columns: Iterable[str]) -> None:
    """Raise one error listing all missing required columns. The check is case-sensitive and ignores order."""
    missing_columns = set(FIELDS).difference(columns)
    if missing_columns:
        raise MissingColumnsError(sorted(missing_columns, key=FIELDS.index))
