"""Data quality audits that report what loading, cleaning and the marts would otherwise reject or mask."""
