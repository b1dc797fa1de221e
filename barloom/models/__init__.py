"""Models trained on the loader's own data to predict failures and detect bad bars and new error types."""
