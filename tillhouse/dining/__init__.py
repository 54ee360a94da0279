"""Restaurant orders, billing and inventory. Status comparisons are case- and whitespace-sensitive."""

# Allowed values for the source's status and payment method columns.
ORDER_STATUSES = ("processing", "cooking", "served", "completed", "cancelled")
LINE_STATUSES = ("waiting", "preparing", "done", "cancelled")
INVOICE_STATUSES = ("unpaid", "paid", "refunded", "cancelled")
PAY_METHODS = ("cash", "transfer", "card", "e_wallet", "qr_code")
