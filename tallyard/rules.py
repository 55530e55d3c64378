"""Business constants and limits shared across jobs."""

from datetime import datetime
from decimal import Decimal

# The as-of time for reports, and the end of the four-week period that follows it.
# Jobs never read the system clock, so runs are reproducible; callers pass their own timestamps.
DEFAULT_AS_OF = datetime(2025, 12, 31)
DEFAULT_PERIOD_END = datetime(2026, 1, 28)

# Order sizing: an order must last for the cover and lead time at the lookback window's usage rate,
# and is never smaller than a multiple of the resource's threshold.
LOOKBACK_DAYS = 30
COVER_DAYS = 30
LEAD_DAYS = 7
THRESHOLD_MULTIPLE = 2

# Valid range for purchase order quantities.
MIN_ORDER_QUANTITY = Decimal("0.01")
MAX_ORDER_QUANTITY = Decimal("99999999.99")

# Purchase order lifecycle statuses.
PENDING = "Pending"
APPROVED = "Approved"
ORDERED = "Ordered"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
ACTIVE_STATUSES = (PENDING, APPROVED, ORDERED)
CLOSED_STATUSES = (DELIVERED, CANCELLED)
ORDER_STATUSES = ACTIVE_STATUSES + CLOSED_STATUSES

# Stock table names as they appear in change feeds and the audit trail.
RESOURCES = "RESOURCES"
USAGE_LOG = "USAGE_LOG"
REORDERS = "REORDERS"

# Row-level operations, plus the other operation types recorded in the audit trail.
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
AUTO_REORDER = "AUTO_REORDER"
AUTO_REORDER_ERROR = "AUTO_REORDER_ERROR"
ROW_OPERATIONS = (INSERT, UPDATE, DELETE)
AUDIT_OPERATIONS = (*ROW_OPERATIONS, AUTO_REORDER, AUTO_REORDER_ERROR)

# Outcomes of an audited operation.
SUCCESS = "SUCCESS"
DENIED = "DENIED"
ERROR = "ERROR"
AUDIT_STATUSES = (SUCCESS, DENIED, ERROR)

# Reasons the calendar rule can block a change.
WEEKDAY_RESTRICTION = "WEEKDAY_RESTRICTION"
HOLIDAY_RESTRICTION = "HOLIDAY_RESTRICTION"
RESTRICTIONS = (WEEKDAY_RESTRICTION, HOLIDAY_RESTRICTION)

# Service accounts for rows that have no human user.
SYSTEM_USER = "SYSTEM"
SWEEP_APPROVER = "SYSTEM_AUTO"
BACKFILL_USER = "BACKFILL"
