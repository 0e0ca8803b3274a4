"""DataFrame-to-DataFrame operators: cleaning, profiling, quality, imputation,
hour bookkeeping, landing-area checks and count reconciliation."""
