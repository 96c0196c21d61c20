-- Uses: stream_daily_revenue
SELECT jour, ca FROM stream_daily_revenue
