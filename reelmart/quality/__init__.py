"""Audits that show what is wrong with the exports and what the warehouse makes of it."""
