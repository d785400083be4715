"""Reading raw extracts: fixed-schema tables, landed JSON pages and CRM metadata."""
