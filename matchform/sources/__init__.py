"""Reading tables and the page archive; writing result tables."""
