"""Models trained on the ledger: fraud scoring, segmentation, forecasting and embeddings."""
