"""Economic indicator names and the groupings used by the reports."""

# Key columns of a time series: one indicator for one area.
SERIES = ("area_code", "indicator")

CPI = "cpi"
YIELD = "interest_rate_10yr"
SP500 = "sp500"
GOLD = "gold"
NASDAQ = "nasdaq"
DEBT = "debt_to_gdp"
DOLLAR = "dollar_index"
INTEREST_PAYMENTS = "federal_interest_payments"
POLICY_RATE = "policy_rate"

# The columns of the monthly panel, in order.
PANEL_INDICATORS = (CPI, YIELD, SP500, GOLD, NASDAQ, DEBT, DOLLAR, INTEREST_PAYMENTS)

# Published annually and dated at fiscal year end, so observations never fall on the 1st of a month.
QUARTERLY_JOIN_INDICATORS = (INTEREST_PAYMENTS,)

EQUITY_INDICES = (SP500, NASDAQ)
ASSETS = (*EQUITY_INDICES, GOLD)
MARKET_INDICATORS = (*ASSETS, DOLLAR)
