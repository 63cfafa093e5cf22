"""Sales star schema: seven conformed dimensions shared by the internet and reseller facts."""
