"""DataFrame-to-DataFrame operators over items, filings, archives and facts."""
