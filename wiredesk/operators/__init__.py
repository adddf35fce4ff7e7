"""DataFrame-to-DataFrame analytics. Operators don't accept paths or publish output."""
