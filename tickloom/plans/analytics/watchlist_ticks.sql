-- The stored ticks of the symbols on a watchlist.
-- uses: history
SELECT tick_id, ticker, event_time, price, day_high, day_low, day_open, volume
FROM history
WHERE ticker IN (SELECT ticker FROM watchlists WHERE list_name = 'core')
