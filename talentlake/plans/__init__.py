"""Query plans: loading, reports, audits and change history of the hiring tables."""
