"""Models trained on the ledger: wallet scores, segments, forecasts and payment anomalies."""
