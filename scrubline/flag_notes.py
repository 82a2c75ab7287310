"""Reviewer-facing notes for each data quality flag."""

FLAG_NOTES = {
    "ADDRESS_INVALID": "The address is not a JSON object",
    "ADDRESS_MISSING": "No address was given",
    "AGE_RECALCULATED": "Worked out from the birth year; confirm it",
    "COST_NEGATIVE": "The cost is below zero; confirm the real one",
    "COST_ZERO": "Free of charge, or not entered?",
    "CURRENCY_UNKNOWN": "Neither VND nor mislabelled USD; confirm the currency",
    "EMAIL_INVALID": "No usable e-mail address; ask for one",
    "EXPECTED_BEFORE_ORDER": "Expected before it was ordered; one of the dates is wrong",
    "FUZZY_DUPLICATE": "Possibly the same firm as",
    "HIRE_BEFORE_BIRTH": "Hired in or before the year of birth; one of the two is wrong",
    "IS_ACTIVE_UNKNOWN": "Not a truth value; taken as inactive",
    "NEGATIVE_BALANCE": "Stock is below zero here; an earlier booking may be missing",
    "ORPHAN_ITEM": "The supplier is not in the master table",
    "ORPHAN_MOVEMENT": "The item is not in the inventory",
    "ORPHAN_ORDER": "The customer or product is not in its master table",
    "ORPHAN_PO": "The supplier or item is not in its master table",
    "ORPHAN_REF_PO": "There is no such purchase order; the booking does not count towards the balance",
    "PAYMENT_TERMS_UNKNOWN": "Choose NET30, NET60 or COD",
    "PHONE_INVALID": "Not a ten-digit mobile number",
    "PRICE_INVALID": "The price is unreadable or not above zero",
    "PRICE_NEGATIVE": "The price is below zero; confirm the real one",
    "PRICE_OUTLIER": "The price is unusually high",
    "PRICE_ZERO": "Free of charge, or not entered?",
    "QTY_NEGATIVE": "The minus sign was dropped; confirm the direction",
    "REORDER_GT_MAX": "Even a full shelf would trigger a reorder",
    "SHIP_BEFORE_ORDER": "Shipped before it was ordered; one of the dates is wrong",
    "STOCK_EXCEED_MAX": "More is in stock than the maximum allows",
    "STOCK_NEGATIVE": "Negative stock was set to 0; count the shelf",
    "TYPE_UNKNOWN": "Choose IN, OUT, RETURN or ADJUSTMENT",
    "WEIGHT_INVALID": "The weight is not above zero",
    "WEIGHT_UNPARSEABLE": "The weight is not a number",
}

# Notes for the SALARY_ISSUE flag, keyed by cause.
SALARY_NOTES = {
    "negative": "The salary is below zero and was left empty; confirm the real one",
    "missing": "The salary is missing or not a number",
    "too_high": "The salary is above the usual range; check its unit",
}
