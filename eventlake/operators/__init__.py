"""DataFrame-to-DataFrame operators: cleaning, hourly counts, dimension handling,
table checks, reports, feed audits and landing-area checks."""
