-- Uses: int_delivery
FROM int_delivery WHERE delivered_at IS NULL
