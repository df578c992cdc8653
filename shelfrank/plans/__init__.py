"""Jobs over the chain's tables: daily reports, audits, and the writing daily runs."""
