"""Sales summaries, audits and history tables built from the retailer's regional feeds."""
