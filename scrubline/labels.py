"""Fixed labels that appear in the output tables. Analysts filter on them, so they are part of the public interface."""

# Placeholders for a missing value ("not determined").
UNKNOWN = "Không xác định"
UNKNOWN_COMPANY = "Không Xác Định"
UNKNOWN_CUSTOMER = "UNKNOWN"
UNKNOWN_STATUS = "unknown"
UNKNOWN_MONTH = "unknown"

# Booleans are stored as text labels because spreadsheets convert TRUE and FALSE on import.
YES, NO = "Có", "Không"
ACTIVE = "Hoạt động"
INACTIVE = "Không hoạt động"

# Stock reconciliation statuses.
MATCHED = "✅ Khớp"
MISMATCHED = "⚠️ Lệch"
NOT_COMPARABLE = "N/A"
WENT_NEGATIVE = "⚠️ Có"
NEVER_NEGATIVE = "✅ Không"

BASE_CURRENCY = "VND"
MISLABELLED_CURRENCY = "USD"

MOVEMENT_TYPES = ("IN", "OUT", "RETURN", "ADJUSTMENT")
