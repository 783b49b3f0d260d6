"""DataFrame-to-DataFrame jobs.  None of them performs I/O or collects."""
