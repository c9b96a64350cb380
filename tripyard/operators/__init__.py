"""DataFrame -> DataFrame building blocks: cleaning, modelling, checks, reports and analytics."""
