"""Analytics beyond the marts: customer lifecycle, revenue audits, market basket analysis and approximate aggregates."""
