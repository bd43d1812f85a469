"""Writing tables: landing appends, overwrites, in-place replacement, schema widening."""
