"""Company funding reports by sector, crisis and outcome.

Funding is a company's lifetime total, attributed to the year it was first funded.
"""
