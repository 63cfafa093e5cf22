"""Sessions, made-up tables and comparisons that the tests share."""
