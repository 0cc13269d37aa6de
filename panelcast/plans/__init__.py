"""End-to-end jobs. Each reads stored inputs, overwrites its outputs and returns a `JobResult`."""
