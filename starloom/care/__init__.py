"""Healthcare star schema: members, providers, care requests and prescriptions."""
