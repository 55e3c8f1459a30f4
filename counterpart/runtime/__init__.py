"""What every job needs from the cluster: a session, its file system, a shared workspace and concurrent jobs."""
