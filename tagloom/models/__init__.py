"""Language models for the copy generation jobs: the interface, a hosted service client, and offline stubs."""
