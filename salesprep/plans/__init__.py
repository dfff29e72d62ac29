"""The order jobs and reports, each a lazy DataFrame built from the sources."""
