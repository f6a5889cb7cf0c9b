"""Jobs that write and manage data: publishing, counting, and derived table maintenance."""
