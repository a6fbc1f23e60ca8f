"""Alert generation from the index, alert delivery and delivery tracking."""
