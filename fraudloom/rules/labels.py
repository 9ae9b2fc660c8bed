"""The values of `event_type` in the report. Downstream consumers depend on the exact strings."""

INVALID_PASSPORT = "Not valid or blocked passport"
INVALID_CONTRACT = "Not valid contract"
CITY_HOP = "Different cities into 1 hour"
AMOUNT_PROBING = "Selection amount"
