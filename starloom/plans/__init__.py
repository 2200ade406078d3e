"""The sales warehouse: silver cleaning, gold star schema, checks, reports and loads."""
