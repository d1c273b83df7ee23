"""DataFrame-to-DataFrame operators: cleaning, modelling, checks, reports and loads."""
