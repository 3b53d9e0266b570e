"""Jobs that apply the request log or a business rule and commit a new dataset version."""
