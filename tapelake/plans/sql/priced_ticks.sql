SELECT * FROM price_ticks WHERE isfinite(last_price) AND last_price > 0
