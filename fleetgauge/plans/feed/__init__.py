"""The ingestion pipeline: producer, consumers, batch jobs and storage maintenance."""
