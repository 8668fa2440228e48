-- The dashboard's buyers and sellers.
SELECT grass_date, daily_buyer, daily_seller FROM {{marketplace_daily_dashboard}}
