from reelreach.cli import main

raise SystemExit(main())
