"""Financial reports: cash ledgers, statements, turnover, revenue and settlement."""
