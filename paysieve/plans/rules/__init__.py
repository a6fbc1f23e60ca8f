"""Amount threshold tuning and fraud rules that span multiple payments."""
