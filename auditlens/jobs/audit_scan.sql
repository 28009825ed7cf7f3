-- Reference SQL (DuckDB) for the audit_scan query, over views named after the tables.
SELECT * FROM audit_log
