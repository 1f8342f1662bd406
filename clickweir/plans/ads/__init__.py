"""Ad clicks: the daily quota, clicks by region, conversions and click fraud."""
