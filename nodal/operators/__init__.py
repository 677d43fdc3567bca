"""DataFrame operators: staging, marts, serving, audits, data tests, reports, event log, parity."""
