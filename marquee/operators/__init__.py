"""DataFrame-to-DataFrame transforms.  None collects data to the driver."""
