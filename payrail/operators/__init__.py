"""DataFrame -> DataFrame operators of the payment pipeline."""
