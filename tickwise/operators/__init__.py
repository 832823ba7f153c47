"""DataFrame -> DataFrame operators: windows, staging, marts, reports, revisions, checks."""
