"""Data quality: validation rules, quarantine, batch metrics and audits of the order feed."""
