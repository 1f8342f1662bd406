"""Page view and visitor metrics: streaming, backfill, reconciliation and forecasting."""
