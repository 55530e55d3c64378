"""Post all five feeds in event-time order, with write restrictions, auto-reorders and auditing.

Two properties let this run as a few joins and windows instead of a sequential loop over all calls.

* A direct edit overwrites a row, so it starts a new *version* of its order or resource that is
  independent of earlier state. Every other call is matched to the version in effect at its
  timestamp, and each version is then posted independently.
* The feeds cannot reference an order created in the same run, so such an order stays pending.
  Order events affect stock and stock changes create orders, but there is no circular dependency.

``edits`` are therefore evaluated first, then ``order_book`` events, then ``stock_book`` movements,
whose orders are sized from the ``usage_book``; ``posting`` orchestrates these steps. The write
restrictions in ``gate`` apply to every resource change: edits, usage, receipts and deliveries.
"""
