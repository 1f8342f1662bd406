"""App marketing analytics: channel activity, funnels and install attribution."""

CLICK = "click"
DOWNLOAD = "download"
INSTALL = "install"
UNINSTALL = "uninstall"
FUNNEL_STEPS = (CLICK, DOWNLOAD, INSTALL, UNINSTALL)
