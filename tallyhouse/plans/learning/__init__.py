"""Models trained on ledger data: account suggestions, forecasts and peer group clustering."""
