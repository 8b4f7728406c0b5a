from habitmap.cli import main

main()
