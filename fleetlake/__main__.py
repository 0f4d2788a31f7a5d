from fleetlake.cli import main

raise SystemExit(main())
