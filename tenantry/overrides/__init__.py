"""Processing for the manually maintained override sheet that maps accounts to parent companies."""
