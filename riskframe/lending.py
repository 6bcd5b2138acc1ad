"""Loan domain definitions: the record schema, outcomes and outlier bounds."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from riskframe.functions.recoding import map_values

LOAN_ID = "loan_id"
REVISION = "revision"
STATUS = "loan_status"
FULLY_PAID = "Fully Paid"
CHARGED_OFF = "Charged Off"
FINISHED_STATUSES = (FULLY_PAID, CHARGED_OFF)
ACTIVE_STATUSES = ("Current", "Late")

# Loan column names and types, in the order they appear in the source exports.
LOAN_TYPES = {
    "loan_id": "bigint",
    "loan_amnt": "double",
    "term": "string",
    "int_rate": "double",
    "installment": "double",
    "grade": "string",
    "sub_grade": "string",
    "emp_title": "string",
    "emp_length": "string",
    "home_ownership": "string",
    "annual_inc": "double",
    "verification_status": "string",
    "issue_d": "string",
    "loan_status": "string",
    "purpose": "string",
    "title": "string",
    "dti": "double",
    "earliest_cr_line": "string",
    "open_acc": "double",
    "pub_rec": "double",
    "revol_bal": "double",
    "revol_util": "double",
    "total_acc": "double",
    "initial_list_status": "string",
    "application_type": "string",
    "mort_acc": "double",
    "pub_rec_bankruptcies": "double",
    "address": "string",
}
LOAN_COLUMNS = tuple(LOAN_TYPES)
LOAN_FIELDS = LOAN_COLUMNS[1:]
NUMERIC_FIELDS = tuple(name for name in LOAN_FIELDS if LOAN_TYPES[name] == "double")
STRING_FIELDS = tuple(name for name in LOAN_FIELDS if LOAN_TYPES[name] == "string")

# Inclusive upper bounds on plausible values; a loan that exceeds any of them is an outlier.
OUTLIER_BOUNDS = {
    "annual_inc": 250_000,
    "dti": 50,
    "open_acc": 40,
    "total_acc": 80,
    "revol_util": 120,
    "revol_bal": 250_000,
}

# Raw loan term values from the exports, including the leading space, mapped to months.
TERM_MONTHS = {" 36 months": 36, " 60 months": 60}

# Raw employment length values from the exports, from shortest to longest.
EMPLOYMENT_LENGTHS = (
    "< 1 year",
    "1 year",
    *(f"{n} years" for n in range(2, 10)),
    "10+ years",
)


def is_finished() -> Column:
    """Check whether the loan is fully paid or charged off."""
    return col(STATUS).isin(*FINISHED_STATUSES)


def repaid_label() -> Column:
    """Return 1 for a fully paid loan, 0 for a charged-off loan, and null otherwise."""
    return map_values(col(STATUS), {FULLY_PAID: 1, CHARGED_OFF: 0})


def default_label() -> Column:
    """Return 1 for a charged-off loan, 0 for a fully paid loan, and null otherwise."""
    return map_values(col(STATUS), {FULLY_PAID: 0, CHARGED_OFF: 1})


def outcome_conditions() -> dict[str, Column]:
    """Return the conditions for the two outcome counts used in most reports, keyed by output column name."""
    status = col(STATUS)
    return {
        "n_fully_paid": status == FULLY_PAID,
        "n_charged_off": status == CHARGED_OFF,
    }
