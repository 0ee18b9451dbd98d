"""Historical views of data that the current-state and daily snapshot tables overwrite or omit."""
