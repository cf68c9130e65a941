SELECT * FROM {{trades_country_daily}}
