"""Sources and sinks: raw tables, staging, the warehouse and CSV reports."""
