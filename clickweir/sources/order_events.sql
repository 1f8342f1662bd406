-- uses: parsed_order_lines
SELECT seq, order_id, event_type, tx_id, ts FROM parsed_order_lines WHERE reason IS NULL
