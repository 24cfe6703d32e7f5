"""Analysis of yields, equities, gold and currencies across rate cycles and crises."""
