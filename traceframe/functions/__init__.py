"""Column functions: JSON access, text rules, ids, and the nested-JSON cut."""
